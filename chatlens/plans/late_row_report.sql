-- Per channel: records, records with a time, and records for which some record
-- received strictly earlier has an event time at or after the record's minute end
-- plus one minute.
with {decoded_wire}, per_receipt as (
  select received_at, max("timestamp") as latest from decoded_wire group by received_at
), before as (
  select received_at,
         max(latest) over (order by received_at rows between unbounded preceding and 1 preceding) as seen
  from per_receipt
)
select d.channel, count(*) as records, count(d."timestamp") as timed,
       count(*) filter (where d."timestamp" is not null
                          and b.seen >= time_bucket(interval '1 minute', d."timestamp") + interval '2 minutes') as late
from decoded_wire d join before b on d.received_at = b.received_at
group by d.channel
