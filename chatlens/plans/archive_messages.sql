-- Every decoded record, cleaned, with its word count.
with {decoded_wire}, m as (
  select "timestamp", channel, author,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from decoded_wire
)
select "timestamp", channel, author, content,
       cast(length(content) - length(replace(content, ' ', '')) + 1 as int) as word_count
from m
