-- Rankings of all closed windows: 10-minute word peaks, top three users and top five words.
with windows as (
  {archived_windows}
), peaks as (
  select archive as ranking, channel, item, null::timestamp as window_start, max(value) as value
  from windows where archive <> 'word_rate' and channel is not null and item is not null group by all
), ranked as (
  select *, row_number() over (partition by ranking, channel order by value desc, item) as place from peaks
)
select 'word_rate' as ranking, channel, null as item, time_bucket(interval 10 minute, window_start, timestamp '1970-01-01') as window_start, max(value) as value
from windows where archive = 'word_rate' and channel is not null group by all
union all
select ranking, channel, item, window_start, value from ranked where place <= case ranking when 'users' then 3 else 5 end
