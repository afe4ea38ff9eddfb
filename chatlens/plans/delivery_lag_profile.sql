-- Receive lag in seconds per channel: count, nearest-rank 50th and 99th percentile, maximum.
with {decoded_wire}, l as (
  select channel, (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 as lag
  from decoded_wire where "timestamp" is not null and channel is not null
), r as (
  select channel, lag, row_number() over (partition by channel order by lag) as rn,
         count(*) over (partition by channel) as n
  from l
)
select channel, max(n) as records,
       min(lag) filter (where rn * 100 >= n * 50) as p50_lag,
       min(lag) filter (where rn * 100 >= n * 99) as p99_lag,
       max(lag) as max_lag
from r group by channel
