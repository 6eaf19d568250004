SELECT * EXCLUDE (origin) FROM synced_tables WHERE origin = 'pages'
