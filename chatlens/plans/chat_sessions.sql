-- Runs of one author's messages in one channel, each at most ten minutes after the one before.
with rows as (
  select timestamp at time zone 'UTC' as t, channel, author from chat_messages
  where timestamp is not null and channel is not null and author is not null
), marked as (
  select *, coalesce(t - lag(t) over w > interval 10 minute, true) as starts from rows
  window w as (partition by channel, author order by t)
), numbered as (
  select *, sum(starts::int) over (partition by channel, author order by t range unbounded preceding) as session from marked
)
select channel, author as user, min(t) as session_start, max(t) as session_end, count(*) as msgcount
from numbered group by channel, author, session
