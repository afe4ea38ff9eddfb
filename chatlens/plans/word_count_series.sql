-- Largest written word count per channel and minute.
select channel, "timestamp" at time zone 'UTC' as "timestamp", max(wordcount) as wordcount
from serving_wordcount group by channel, "timestamp" order by channel, "timestamp"
