-- Status of each record: ok with time, channel and author; undecodable when all four are null.
with {decoded_wire}
select "partition", "offset",
       case when "timestamp" is not null and channel is not null and author is not null then 'ok'
            when "timestamp" is null and channel is null and author is null and content is null then 'undecodable'
            else 'incomplete' end as status
from decoded_wire
