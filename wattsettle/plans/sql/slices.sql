-- uses: distributor_groups
SELECT c.*, g.* FROM contracts c JOIN distributor_groups g ON g.group_id NOT IN (12, 19, 20)
