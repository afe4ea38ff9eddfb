-- Cleaned messages with their word counts.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel, author,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages
)
select ts as "timestamp", channel, author, content,
       cast(length(content) - length(replace(content, ' ', '')) + 1 as int) as word_count
from m
