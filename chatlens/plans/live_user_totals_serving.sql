-- Decoded records per channel and author.
with {decoded_wire}
select channel, author as "user", count(*) as msgcount from decoded_wire
where channel is not null and author is not null group by channel, author
