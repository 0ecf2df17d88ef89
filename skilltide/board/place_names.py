"""Common geographic names that the cleaning rules lack, by ISO country code."""

# Country aliases: native names, names in neighbouring languages and informal names.
COUNTRY_NAMES = {
    "AT": ["Österreich"],
    "BE": ["België", "Belgien"],
    "CH": ["Schweiz", "Svizzera"],
    "CZ": ["Česko", "Česká republika"],
    "DE": ["Deutschland", "Alemania", "Duitsland"],
    "DK": ["Danmark"],
    "EE": ["Eesti"],
    "ES": ["España", "Spanien"],
    "FI": ["Suomi"],
    "FR": ["Frankreich", "Francia"],
    "GB": ["Britain"],
    "GR": ["Hellas", "Ελλάδα"],
    "HR": ["Hrvatska"],
    "HU": ["Magyarország"],
    "IE": ["Éire"],
    "IT": ["Italia"],
    "LT": ["Lietuva"],
    "LV": ["Latvija"],
    "NL": ["Nederland", "Holland", "Niederlande"],
    "NO": ["Norge"],
    "PL": ["Polska"],
    "RS": ["Srbija"],
    "SE": ["Sverige"],
    "SI": ["Slovenija"],
    "SK": ["Slovensko"],
    "TR": ["Turkey"],
    "US": ["USA"],
}

# Regions and cities that often appear in adverts without a country.
REGION_NAMES = {
    "AT": ["Vienna", "Wien", "Tyrol", "Styria"],
    "AU": ["New South Wales", "Sydney", "Melbourne"],
    "BE": ["Brussels", "Bruxelles", "Antwerp", "Flanders", "Wallonia"],
    "CA": ["Ontario", "Québec", "British Columbia"],
    "CH": ["Zürich", "Geneva", "Genève", "Basel", "Ticino"],
    "CZ": ["Prague", "Praha", "Bohemia", "Moravia"],
    "DE": [
        "Berlin",
        "Hamburg",
        "Munich",
        "Cologne",
        "Frankfurt",
        "Bavaria",
        "Bayern",
        "Hessen",
        "Saxony",
    ],
    "DK": ["Copenhagen", "Jutland"],
    "EE": ["Tallinn"],
    "ES": [
        "Madrid",
        "Barcelona",
        "Valencia",
        "Catalonia",
        "Catalunya",
        "Andalusia",
        "Basque Country",
    ],
    "FI": ["Helsinki", "Uusimaa"],
    "FR": [
        "Paris",
        "Lyon",
        "Toulouse",
        "Brittany",
        "Bretagne",
        "Normandy",
        "Provence",
        "Occitanie",
    ],
    "GB": ["London", "Manchester", "Edinburgh", "Yorkshire"],
    "GR": ["Athens", "Attica", "Crete"],
    "HR": ["Zagreb", "Dalmatia"],
    "HU": ["Budapest"],
    "IE": ["Dublin", "Leinster"],
    "IT": [
        "Rome",
        "Milan",
        "Milano",
        "Turin",
        "Lombardy",
        "Lazio",
        "Tuscany",
        "Sicily",
    ],
    "LT": ["Vilnius"],
    "NL": ["Amsterdam", "Rotterdam", "Utrecht", "Eindhoven", "The Hague", "Gelderland"],
    "NO": ["Oslo"],
    "PL": ["Warsaw", "Warszawa", "Wrocław", "Mazovia"],
    "PT": ["Lisbon", "Lisboa", "Algarve"],
    "RO": ["Bucharest", "Transylvania"],
    "SE": ["Stockholm", "Gothenburg", "Skåne"],
    "SK": ["Bratislava"],
    "US": ["California", "Texas", "New York", "New England"],
}
