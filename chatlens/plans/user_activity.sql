-- Messages per channel and author.
select channel, author as "user", count(*) as msgcount from chat_messages group by channel, author
