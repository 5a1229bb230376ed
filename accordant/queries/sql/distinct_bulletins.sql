-- What the stream without duplicates holds, apart from the row that happens to stand for each set of copies.
SELECT DISTINCT country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, footnote
FROM cleaned_bulletins
