-- Largest written message count per channel and user.
select channel, "user", max(msgcount) as msgcount from serving_msgperuser
group by channel, "user" order by msgcount desc, channel, "user"
