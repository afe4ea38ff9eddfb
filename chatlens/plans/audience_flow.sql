-- Authors all of whose messages are in one channel in a window and in another in the window before.
with placed as (
  select distinct channel, author, time_bucket(interval 5 minute, timestamp at time zone 'UTC', timestamp '1970-01-01') as start
  from chat_messages where timestamp is not null and channel is not null and author is not null
), homes as (
  select author, start, min(channel) as home from placed group by all having count(*) = 1
), moves as (
  select b.home as from_channel, a.home as to_channel, a.start as window_start, count(*) as moved
  from homes a join homes b on b.author = a.author and b.start = a.start - interval 5 minute and b.home <> a.home
  group by all having count(*) >= 3
), audiences as (
  select channel, start, count(*) as audience from placed group by all
)
select m.*, m.moved / audience as share
from moves m join audiences on channel = from_channel and start = window_start - interval 5 minute
