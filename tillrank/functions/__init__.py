"""Native column expressions for dates, money, JSON and scores. No Python UDFs are used."""
