-- Messages of the channels chosen as in channel_selection.
with l as (
  select *, row_number() over (partition by user_login order by viewer_count desc, user_name) as rk from live_streams
), chosen as (
  select user_login from l where rk = 1
  order by viewer_count desc, user_name, user_login limit 20
)
select "timestamp" at time zone 'UTC' as "timestamp", channel, author, content
from chat_messages where channel in (select user_login from chosen)
