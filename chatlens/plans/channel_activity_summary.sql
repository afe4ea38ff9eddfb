-- Per channel: messages, words, distinct authors, blank messages, first and last time.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel, author,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where channel is not null
)
select channel, count(*) as messages,
       cast(sum(length(content) - length(replace(content, ' ', '')) + 1) as bigint) as words,
       count(distinct author) as chatters,
       count(*) filter (where content = '') as blank_messages,
       min(ts) as first_seen, max(ts) as last_seen
from m group by channel
