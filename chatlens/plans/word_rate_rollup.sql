-- Hourly words, messages and distinct active minutes per channel.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where channel is not null and "timestamp" is not null
)
select channel, time_bucket(interval '1 hour', ts) as hour_start,
       cast(sum(length(content) - length(replace(content, ' ', '')) + 1) as bigint) as words,
       count(*) as messages,
       count(distinct time_bucket(interval '1 minute', ts)) as active_minutes
from m group by channel, time_bucket(interval '1 hour', ts)
