-- Each word's largest 5-minute window occurrence count per channel.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages
), t as (
  select ts, channel, unnest(string_split(content, ' ')) as word from m
), w as (
  select channel, word, count(*) as c from t
  where ts is not null and word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
  group by channel, word, time_bucket(interval '5 minutes', ts)
)
select channel, word, max(c) as "count" from w group by channel, word
