-- Per game and minute, the word sums of its channels; unlisted channels form the null game.
with m as (
  select "timestamp" at time zone 'UTC' as ts, channel,
         trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content
  from chat_messages where "timestamp" is not null and channel is not null
), wpm as (
  select channel, time_bucket(interval '1 minute', ts) as "timestamp",
         sum(length(content) - length(replace(content, ' ', '')) + 1) as wordcount
  from m group by channel, time_bucket(interval '1 minute', ts)
), cg as (
  select user_login as channel, max(game_id) as game_id from live_streams
  where user_login is not null group by user_login
)
select cg.game_id, g.name as game_name, wpm."timestamp", cast(sum(wpm.wordcount) as bigint) as wordcount
from wpm left join cg on wpm.channel = cg.channel left join games g on g.game_id = cg.game_id
where wpm.wordcount is not null
group by cg.game_id, g.name, wpm."timestamp"
