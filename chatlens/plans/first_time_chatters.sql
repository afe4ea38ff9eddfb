-- Authors per channel and 5-minute window whose first message in the channel falls there.
with f as (
  select channel, author, min("timestamp" at time zone 'UTC') as first_time from chat_messages
  where channel is not null and author is not null and "timestamp" is not null
  group by channel, author
)
select channel, time_bucket(interval '5 minutes', first_time) as window_start, count(*) as new_chatters
from f group by channel, time_bucket(interval '5 minutes', first_time)
