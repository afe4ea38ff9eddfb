-- Encoding then decoding changes nothing: the messages themselves.
select "timestamp" at time zone 'UTC' as "timestamp", channel, author, content from chat_messages
