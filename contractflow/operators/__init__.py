"""``DataFrame -> DataFrame`` building blocks: decoding, contracts, joins, merges, sketches."""
