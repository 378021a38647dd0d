-- Distinct members of the bot group.
SELECT DISTINCT ug_user FROM user_groups WHERE ug_group = 'bot'
