SELECT channel_key::BIGINT AS channel_key, channel_name, platform_type
FROM (
    VALUES (1, 'Web', 'Desktop / Mobile Browser'), (2, 'Mobile App', 'iOS / Android Native'), (3, 'In-Store', 'Brick & Mortar POS')
) AS channels (channel_key, channel_name, platform_type)
