-- Cohorts of new chatters per channel, and how many write again on later days (noon to noon).
with {decoded_week}, days as (
  select distinct channel, author, cast("timestamp" - interval 12 hour as date) as day
  from decoded_wire
  where "timestamp" is not null and channel is not null and author is not null
), cohorts as (
  select *, min(day) over (partition by channel, author) as cohort_day from days
), counts as (
  select channel, cohort_day, cast(day - cohort_day as int) as days_later, count(*) as chatters from cohorts group by all
)
select c.*, c.chatters / s.chatters as retention
from counts c join counts s on s.channel = c.channel and s.cohort_day = c.cohort_day and s.days_later = 0
