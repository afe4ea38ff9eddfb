-- Word totals and top words by best window, as one set; the rows appended before the overwrite are gone.
with tokens as (
  select timestamp at time zone 'UTC' as t, channel, unnest(string_split(trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), ' ')) as word
  from chat_messages where channel is not null
), kept as (
  select * from tokens where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
), windows as (
  select channel, word, time_bucket(interval 5 minute, t, timestamp '1970-01-01') as start, count(*) as n from kept where t is not null group by all
), peaks as (
  select channel, word, max(n) as count from windows group by all
)
select channel, word, count(*) as count from kept group by all
union
select channel, word, count from (
  select *, row_number() over (partition by channel order by count desc, word) as place from peaks
) where place <= 5
