-- Full counts of every window that had closed by the end of the topic.
with {decoded_wire}, clean as (
  select "timestamp" as t, channel, author, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content from decoded_wire
), tokens as (
  select t, channel, unnest(string_split(content, ' ')) as word from clean
), kept as (
  select * from tokens where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
), windows as (
  select 'word_rate' as archive, channel, null as item, date_trunc('minute', t) as window_start,
         sum(len(string_split(content, ' ')))::bigint as value, interval 2 minute as closes, (select max(t) from clean) as latest
  from clean where t is not null and content is not null group by all
  union all
  select 'words', channel, word, time_bucket(interval 5 minute, t, timestamp '1970-01-01'), count(*), interval 7 minute, (select max(t) from kept)
  from kept where t is not null group by all
  union all
  select 'users', channel, author, time_bucket(interval 5 minute, t, timestamp '1970-01-01'), count(*), interval 7 minute, (select max(t) from clean)
  from clean where t is not null group by all
)
select archive, channel, item, window_start, value from windows where window_start + closes <= latest
