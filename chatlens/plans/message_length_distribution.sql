-- Messages per channel and word count.
with m as (
  select channel, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where channel is not null and content is not null
)
select channel, cast(length(content) - length(replace(content, ' ', '')) + 1 as int) as word_count,
       count(*) as messages
from m group by all
