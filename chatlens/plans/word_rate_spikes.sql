-- Channel-minutes with at least 20 words and at least three times the average of the
-- previous ten minutes (silent minutes counting zero), once a channel has ten minutes of history.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where "timestamp" is not null and channel is not null
), wpm as (
  select channel, time_bucket(interval '1 minute', ts) as "timestamp",
         sum(length(content) - length(replace(content, ' ', '')) + 1) as wordcount
  from m group by channel, time_bucket(interval '1 minute', ts)
), t as (
  select channel, "timestamp", wordcount,
         coalesce(sum(wordcount) over (partition by channel order by "timestamp"
                  range between interval 10 minutes preceding and interval 1 minute preceding), 0) / 10.0 as trailing_avg,
         "timestamp" - min("timestamp") over (partition by channel) as history
  from wpm where wordcount is not null
)
select channel, "timestamp", cast(wordcount as bigint) as wordcount, cast(trailing_avg as double) as trailing_avg
from t where wordcount >= 20 and wordcount >= 3.0 * trailing_avg
  and history >= interval 10 minutes
