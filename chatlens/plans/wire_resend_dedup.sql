-- One record per distinct payload: the first received, then lowest partition and offset.
with r as (
  select *, row_number() over (partition by value order by received_at, "partition", "offset") as rk
  from chat_wire where value is not null
)
select "offset", "partition", received_at at time zone 'UTC' as received_at, value from r where rk = 1
