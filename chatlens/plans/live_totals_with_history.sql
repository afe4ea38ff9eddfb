-- Word and user totals per channel over the week's topic and the live one together.
with week as (
  with {decoded_week} select channel, author, content from decoded_wire
), live as (
  with {decoded_wire} select channel, author, content from decoded_wire
), m as (
  select channel, author, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from (select * from week union all select * from live) where channel is not null
), t as (
  select channel, unnest(string_split(content, ' ')) as word from m
)
select 'words' as total, channel, word as item, count(*) as value from t
where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
group by channel, word
union all
select 'users', channel, author, count(*) from m where author is not null group by channel, author
