-- Authors in at least two channels, with channel count and messages.
select author, count(distinct channel) as channels, count(*) as messages
from chat_messages where author is not null and channel is not null
group by author having count(distinct channel) >= 2
