-- The hundred most used words over all channels, ties by word.
with m as (
  select trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content from chat_messages
), t as (
  select unnest(string_split(content, ' ')) as word from m
)
select word, count(*) as "count" from t
where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
group by word order by "count" desc, word limit 100
