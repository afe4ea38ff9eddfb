-- The same cleaned text posted at least five times by one author in one channel.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel, author,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where channel is not null and author is not null
)
select channel, author, content, count(*) as repeats, min(ts) as first_seen, max(ts) as last_seen
from m where content <> '' group by channel, author, content having count(*) >= 5
