-- Each user's largest 5-minute window message count per channel.
with w as (
  select channel, author, count(*) as msgcount
  from chat_messages where "timestamp" is not null
  group by channel, author, time_bucket(interval '5 minutes', "timestamp" at time zone 'UTC')
)
select channel, author as "user", max(msgcount) as msgcount from w group by channel, author
