-- Ten most used words per game's chat, ties by word.
with m as (
  select channel, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where channel is not null
), t as (
  select channel, unnest(string_split(content, ' ')) as word from m
), wf as (
  select channel, word, count(*) as c from t
  where word <> '' and lower(replace(word, 'İ', 'i' || chr(775))) not in ({stop_words})
  group by channel, word
), cg as (
  select user_login as channel, max(game_id) as game_id from live_streams
  where user_login is not null group by user_login
), pg as (
  select cg.game_id, wf.word, sum(wf.c) as "count" from wf left join cg on wf.channel = cg.channel
  group by cg.game_id, wf.word
), r as (
  select *, row_number() over (partition by game_id order by "count" desc, word) as rk from pg
)
select game_id, word, cast("count" as bigint) as "count" from r where rk <= 10
