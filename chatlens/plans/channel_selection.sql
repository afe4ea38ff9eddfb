-- The twenty most-watched broadcasters, a repeated listing counted once.
with l as (
  select *, row_number() over (partition by user_login order by viewer_count desc, user_name) as rk from live_streams
)
select user_login, user_name, viewer_count from l
where rk = 1
order by viewer_count desc, user_name, user_login limit 20
