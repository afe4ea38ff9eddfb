-- Largest per-minute word sum per channel and UTC 10-minute window.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages
), wpm as (
  select channel, time_bucket(interval '1 minute', ts) as minute,
         sum(cast(length(content) - length(replace(content, ' ', '')) + 1 as int)) as wordcount
  from m where ts is not null group by channel, time_bucket(interval '1 minute', ts)
)
select channel, time_bucket(interval '10 minutes', minute) as "timestamp",
       cast(max(wordcount) as bigint) as wordcount
from wpm group by channel, time_bucket(interval '10 minutes', minute)
order by channel nulls first, "timestamp"
