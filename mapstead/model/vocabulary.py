"""The allowed values of the enumerated columns."""


def _split_values(text: str) -> tuple[str, ...]:
    return tuple(text.split())


OPERATING_STATUSES = _split_values("open temporarily_closed permanently_closed")

BUILDING_SUBTYPES = _split_values(
    """agricultural civic commercial education entertainment industrial medical military
    outbuilding religious residential service transportation"""
)

BUILDING_CLASSES = _split_values(
    """agricultural allotment_house apartments barn beach_hut boathouse bridge_structure bungalow
    bunker cabin carport cathedral chapel church civic college commercial cowshed detached digester
    dormitory dwelling_house factory farm farm_auxiliary fire_station garage garages ger glasshouse
    government grandstand greenhouse guardhouse hangar hospital hotel house houseboat hut
    industrial kindergarten kiosk library manufacture military monastery mosque office outbuilding
    parking pavilion post_office presbytery public religious residential retail roof school semi
    semidetached_house service shed shrine silo slurry_tank sports_centre sports_hall stable
    stadium static_caravan stilt_house storage_tank sty supermarket synagogue temple terrace
    toilets train_station transformer_tower transportation trullo university warehouse
    wayside_shrine"""
)

FACADE_MATERIALS = _split_values(
    "brick cement_block clay concrete glass metal plaster plastic stone timber_framing wood"
)

ROOF_MATERIALS = _split_values(
    """concrete copper eternit glass grass gravel metal plastic roof_tiles slate solar_panels
    tar_paper thatch wood"""
)

ROOF_SHAPES = _split_values(
    """dome flat gabled gambrel half_hipped hipped mansard onion pyramidal round saltbox sawtooth
    skillion spherical"""
)

ROOF_ORIENTATIONS = _split_values("across along")

WATER_SUBTYPES = _split_values(
    "canal human_made lake ocean physical pond reservoir river spring stream wastewater water"
)

WATER_CLASSES = _split_values(
    """basin bay blowhole canal cape ditch dock drain fairway fish_pass fishpond geyser hot_spring
    lagoon lake moat ocean oxbow pond reflecting_pool reservoir river salt_pond sea sewage shoal
    spring strait stream swimming_pool tidal_channel wastewater water water_storage waterfall"""
)

# From the broadest kind of division to the most specific.
DIVISION_SUBTYPES = _split_values(
    """country dependency macroregion region macrocounty county localadmin locality borough
    macrohood neighborhood microhood"""
)

DIVISION_CLASSES = _split_values("land maritime")


def to_sql_list(values: tuple[str, ...]) -> str:
    """Format vocabulary values as a list of SQL literals, for use after ``IN`` or ``array``."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


# Regex patterns for hex colours, ISO 3166-1 country codes and ISO 3166-2 region codes.
HEX_COLOUR = "#([0-9A-Fa-f]{3}){1,2}"
COUNTRY_CODE = "[A-Z]{2}"
REGION_CODE = "[A-Z]{2}-[A-Z0-9]{1,3}"
