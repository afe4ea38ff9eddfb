-- Messages per channel, author and UTC 5-minute window.
with m as (select "timestamp" at time zone 'UTC' as ts, channel, author from chat_messages)
select channel, author as "user", count(*) as msgcount,
       time_bucket(interval '5 minutes', ts) as window_start,
       time_bucket(interval '5 minutes', ts) + interval '5 minutes' as window_end
from m where ts is not null
group by channel, author, time_bucket(interval '5 minutes', ts)
