-- Three users per channel with the most messages, ties by user.
with p as (
  select channel, author as "user", count(*) as msgcount from chat_messages
  where channel is not null and author is not null group by channel, author
), r as (
  select *, row_number() over (partition by channel order by msgcount desc, "user") as rk from p
)
select channel, "user", msgcount from r where rk <= 3 order by channel, msgcount desc, "user"
