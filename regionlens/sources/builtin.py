"""The built-in country-to-region dictionary.

Used when no dictionary file is given, for example to place social posts whose
country names follow the common English spellings below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.schemas import NOT_FOUND, REGION_DICT

# Built-in dictionary: eight regions and their 231 countries, in published
# order, spelled exactly as lookups must match them (case and spaces count).
BUILTIN_REGIONS = (
    ('Africa', (
        'Algeria', 'Angola', 'Benin', 'Botswana', 'Burkina Faso', 'Burundi', 'Cameroon',
        'Cape Verde', 'Central African Republic', 'Chad', 'Comoros', "Cote d'Ivoire",
        'Democratic Republic of the Congo', 'Djibouti', 'Egypt', 'Equatorial Guinea', 'Eritrea',
        'Ethiopia', 'Gabon', 'Gambia', 'Ghana', 'Guinea', 'Guinea-Bissau', 'Kenya', 'Lesotho',
        'Liberia', 'Libya', 'Madagascar', 'Malawi', 'Mali', 'Mauritania', 'Mauritius',
        'Morocco', 'Mozambique', 'Namibia', 'Niger', 'Nigeria', 'Republic of the Congo',
        'Reunion', 'Rwanda', 'Saint Helena', 'Sao Tome and Principe', 'Senegal', 'Seychelles',
        'Sierra Leone', 'Somalia', 'South Africa', 'South Sudan', 'Sudan', 'Swaziland',
        'Tanzania', 'Togo', 'Tunisia', 'Uganda', 'Western Sahara', 'Zambia', 'Zimbabwe',
    )),
    ('Asia', (
        'Afghanistan', 'Armenia', 'Azerbaijan', 'Bahrain', 'Bangladesh', 'Bhutan', 'Brunei',
        'Burma', 'Cambodia', 'China', 'Cyprus', 'East Timor', 'Georgia', 'Hong Kong', 'India',
        'Indonesia', 'Iran', 'Iraq', 'Israel', 'Japan', 'Jordan', 'Kazakhstan', 'Kuwait',
        'Kyrgyzstan', 'Laos', 'Lebanon', 'Macau', 'Malaysia', 'Maldives', 'Mongolia', 'Nepal',
        'North Korea', 'Oman', 'Pakistan', 'Philippines', 'Qatar', 'Saudi Arabia', 'Singapore',
        'South Korea', 'Sri Lanka', 'Syria', 'Taiwan', 'Tajikistan', 'Thailand', 'Turkey',
        'Turkmenistan', 'United Arab Emirates', 'Uzbekistan', 'Vietnam', 'Yemen',
    )),
    ('Caribbean', (
        'Anguilla', 'Antigua and Barbuda', 'Aruba', 'The Bahamas', 'Barbados', 'Bermuda',
        'British Virgin Islands', 'Cayman Islands', 'Cuba', 'Dominica', 'Dominican Republic',
        'Grenada', 'Guadeloupe', 'Haiti', 'Jamaica', 'Martinique', 'Montserrat',
        'Netherlands Antilles', 'Puerto Rico', 'Saint Kitts and Nevis', 'Saint Lucia',
        'Saint Vincent and the Grenadines', 'Trinidad and Tobago', 'Turks and Caicos Islands',
        'U.S. Virgin Islands',
    )),
    ('Central America', (
        'Belize', 'Costa Rica', 'El Salvador', 'Guatemala', 'Honduras', 'Nicaragua', 'Panama',
    )),
    ('Europe', (
        'Albania', 'Andorra', 'Austria', 'Belarus', 'Belgium', 'Bosnia and Herzegovina',
        'Bulgaria', 'Croatia', 'Czech Republic', 'Denmark', 'Estonia', 'Finland', 'France',
        'Germany', 'Gibraltar', 'Greece', 'Holy See', 'Hungary', 'Iceland', 'Ireland', 'Italy',
        'Kosovo', 'Latvia', 'Liechtenstein', 'Lithuania', 'Luxembourg', 'Macedonia', 'Malta',
        'Moldova', 'Monaco', 'Montenegro', 'Netherlands', 'Norway', 'Poland', 'Portugal',
        'Romania', 'Russia', 'San Marino', 'Slovak Republic', 'Slovenia', 'Spain', 'Serbia',
        'Serbia and Montenegro', 'Sweden', 'Switzerland', 'Ukraine', 'United Kingdom',
    )),
    ('North America', (
        'Canada', 'Greenland', 'Mexico', 'Saint Pierre and Miquelon', 'United States',
    )),
    ('Oceania', (
        'American Samoa', 'Australia', 'Christmas Island', 'Cocos (Keeling) Islands',
        'Cook Islands', 'Federated States of Micronesia', 'Fiji', 'French Polynesia', 'Guam',
        'Kiribati', 'Marshall Islands', 'Nauru', 'New Caledonia', 'New Zealand', 'Niue',
        'Northern Mariana Islands', 'Palau', 'Papua New Guinea', 'Pitcairn Islands', 'Samoa',
        'Solomon Islands', 'Tokelau', 'Tonga', 'Tuvalu', 'Vanuatu', 'Wallis and Futuna Islands',
    )),
    ('South America', (
        'Argentina', 'Bolivia', 'Brazil', 'Chile', 'Colombia', 'Ecuador', 'Falkland Islands',
        'French Guiana', 'Guyana', 'Paraguay', 'Peru', 'Suriname', 'Uruguay', 'Venezuela',
    )),
)



def builtin_region_dict(spark: SparkSession) -> DataFrame:
    """The built-in dictionary as (name, countries) records, like a dictionary file."""
    rows = [(region, list(countries)) for region, countries in BUILTIN_REGIONS]
    return spark.createDataFrame(rows, REGION_DICT)


def builtin_region_names() -> list[str]:
    """The eight region names of the built-in dictionary."""
    return [region for region, _ in BUILTIN_REGIONS]


def lookup_builtin(country: str | None) -> str:
    """Region of one country name in the built-in dictionary, for small
    driver-side checks; jobs use a join against the dimension instead."""
    for region, countries in BUILTIN_REGIONS:
        if country in countries:
            return region
    return NOT_FOUND


def builtin_dimension(spark: SparkSession) -> DataFrame:
    """(region, country) rows of the built-in dictionary; 231 rows."""
    return builtin_region_dict(spark).select(
        F.col("name").alias("region"), F.explode("countries").alias("country"))
