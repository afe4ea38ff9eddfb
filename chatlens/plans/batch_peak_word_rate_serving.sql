-- Largest non-null per-minute word sum per channel and 10-minute window, channelled rows only.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where "timestamp" is not null and channel is not null
), wpm as (
  select channel, time_bucket(interval '1 minute', ts) as minute,
         sum(length(content) - length(replace(content, ' ', '')) + 1) as wordcount
  from m group by channel, time_bucket(interval '1 minute', ts)
)
select channel, time_bucket(interval '10 minutes', minute) as "timestamp", cast(max(wordcount) as bigint) as wordcount
from wpm where wordcount is not null group by channel, time_bucket(interval '10 minutes', minute)
