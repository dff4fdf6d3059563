SELECT fsubreg, uniqueadid, postdate, 'https://ads.example/en' || urllinkshort AS url FROM ad_index
