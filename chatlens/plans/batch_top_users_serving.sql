-- Three users per channel with the best 5-minute window, as written to the batch serving table.
with w as (
  select channel, author, count(*) as msgcount
  from chat_messages where "timestamp" is not null
  group by channel, author, time_bucket(interval '5 minutes', "timestamp" at time zone 'UTC')
), p as (
  select channel, author as "user", max(msgcount) as msgcount from w
  where channel is not null and author is not null group by channel, author
), r as (
  select *, row_number() over (partition by channel order by msgcount desc, "user") as rk from p
)
select channel, "user", msgcount from r where rk <= 3 order by channel, msgcount desc, "user"
