-- Five words per channel with the best 5-minute window, as written to the batch serving table.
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
), p as (
  select channel, word, max(c) as "count" from w where channel is not null group by channel, word
), r as (
  select *, row_number() over (partition by channel order by "count" desc, word) as rk from p
)
select channel, word, "count" from r where rk <= 5 order by channel, "count" desc, word
