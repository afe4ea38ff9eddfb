-- Each topic record's partition and offset with its decoded message fields.
with {decoded_wire}
select "partition", "offset", "timestamp", channel, author, content from decoded_wire
