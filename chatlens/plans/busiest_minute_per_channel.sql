-- Each channel's minute with the most words, earliest on ties.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where "timestamp" is not null and channel is not null
), wpm as (
  select channel, time_bucket(interval '1 minute', ts) as "timestamp",
         cast(sum(length(content) - length(replace(content, ' ', '')) + 1) as bigint) as wordcount
  from m group by channel, time_bucket(interval '1 minute', ts)
), r as (
  select *, row_number() over (partition by channel order by wordcount desc, "timestamp") as rk
  from wpm where wordcount is not null
)
select channel, "timestamp", wordcount from r where rk = 1
