-- Sum of word counts per channel and UTC minute.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages
)
select channel, time_bucket(interval '1 minute', ts) as "timestamp",
       cast(sum(cast(length(content) - length(replace(content, ' ', '')) + 1 as int)) as bigint) as wordcount
from m where ts is not null
group by channel, time_bucket(interval '1 minute', ts)
