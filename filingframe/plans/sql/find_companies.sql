-- Company ids whose filing name contains MERIDIAN.
SELECT DISTINCT cik FROM sub WHERE contains(name, 'MERIDIAN')
