-- Occurrences per channel, word and UTC 5-minute window.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages
), t as (
  select ts, channel, unnest(string_split(content, ' ')) as word from m
)
select channel, word, count(*) as "count",
       time_bucket(interval '5 minutes', ts) as window_start,
       time_bucket(interval '5 minutes', ts) + interval '5 minutes' as window_end
from t
where ts is not null and word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
group by channel, word, time_bucket(interval '5 minutes', ts)
