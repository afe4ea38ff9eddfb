-- Distinct union of the serving rows and the word totals of channelled messages.
with m as (
  select channel, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where channel is not null
), t as (
  select channel, unnest(string_split(content, ' ')) as word from m
), n as (
  select channel, word, count(*) as "count" from t
  where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
  group by channel, word
)
select distinct channel, word, "count" from (
  select channel, word, "count" from serving_wordfreq union all select channel, word, "count" from n
)
