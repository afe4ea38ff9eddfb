-- Five words per channel with the most occurrences, ties by word.
with m as (
  select channel, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where channel is not null
), t as (
  select channel, unnest(string_split(content, ' ')) as word from m
), p as (
  select channel, word, count(*) as "count" from t
  where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
  group by channel, word
), r as (
  select *, row_number() over (partition by channel order by "count" desc, word) as rk from p
)
select channel, word, "count" from r where rk <= 5 order by channel, "count" desc, word
