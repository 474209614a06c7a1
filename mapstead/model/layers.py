"""The four feature layers: their locations within a release and their documented schemas."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from mapstead.model import vocabulary

# The coordinate system of all geometry: WGS-84 longitude and latitude.
SRID = 4326

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
FLAG = BooleanType()
LONG = LongType()
FLOAT = FloatType()
TIME = TimestampType()
TEXTS = ArrayType(TEXT)
TAGS = MapType(TEXT, TEXT)
RANGE = ArrayType(DOUBLE)


def struct_type(**fields: DataType) -> StructType:
    """Build a struct type from the given fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def column(
    name: str,
    data_type: DataType,
    comment: str,
    allowed: tuple[str, ...] = (),
    **metadata,
) -> StructField:
    """Build a documented field, recording any allowed values in its comment and metadata."""
    if allowed:
        comment += f"\nAllowed values: {', '.join(allowed)}."
        metadata["allowed_values"] = list(allowed)
    return StructField(name, data_type, metadata={"comment": comment, **metadata})


BBOX = struct_type(xmin=FLOAT, xmax=FLOAT, ymin=FLOAT, ymax=FLOAT)

NAME_RULE = struct_type(
    variant=TEXT,
    language=TEXT,
    perspectives=struct_type(mode=TEXT, countries=TEXTS),
    value=TEXT,
    between=RANGE,
    side=TEXT,
)
NAME_SET = struct_type(primary=TEXT, common=TAGS, rules=ArrayType(NAME_RULE))

SOURCE = struct_type(
    property=TEXT,
    dataset=TEXT,
    license=TEXT,
    record_id=TEXT,
    update_time=TEXT,
    confidence=DOUBLE,
    between=RANGE,
)

ADDRESS = struct_type(
    freeform=TEXT, locality=TEXT, postcode=TEXT, region=TEXT, country=TEXT
)

ID = column(
    "id", TEXT, "Identifies the feature, and stays the same from release to release."
)
VERSION = column(
    "version", INT, "Revision number; it normally rises when the record changes."
)
LEVEL = column("level", INT, "Stacking order for drawing. 0 is what a passer-by sees.")
NAMES = column(
    "names",
    NAME_SET,
    'What the feature is called: "primary" is its everyday name, "common" has translations by '
    'language tag, and "rules" has official, short and alternate forms.',
)
SOURCES = column(
    "sources",
    ArrayType(SOURCE),
    "Upstream records behind the feature, with their licences. An entry that names a property "
    "accounts for that property only.",
)

BOX_COLUMNS = (
    column(
        "xmin",
        DOUBLE,
        "Longitude of the west side of the feature's box. Clustering key.",
    ),
    column(
        "ymin",
        DOUBLE,
        "Latitude of the south side of the feature's box. Clustering key.",
    ),
    column(
        "xmax",
        DOUBLE,
        "Longitude of the east side of the feature's box. Clustering key.",
    ),
    column(
        "ymax",
        DOUBLE,
        "Latitude of the north side of the feature's box. Clustering key.",
    ),
)

AREA_TYPES = ("Polygon", "MultiPolygon")


@dataclass(frozen=True, eq=False)
class LayerSpec:
    """A set of features that is delivered as one directory and landed as one table.

    ``has_copies`` means the source may contain duplicate rows; ids are otherwise unique.
    ``is_detailed`` means geometries have so many vertices that row count is a poor proxy for size.
    """

    name: str
    theme: str
    type: str
    subject: str
    attributes: tuple[StructField, ...]
    geometry_types: tuple[str, ...]
    has_copies: bool = False
    is_detailed: bool = False

    @property
    def description(self) -> str:
        """The landed table's comment."""
        return (
            f"{self.subject}\nHolds the features whose box reaches the landing region, unclipped. "
            "Files are clustered by xmin, ymin, xmax and ymax, so a filter on these skips most."
        )

    @property
    def geometry(self) -> StructField:
        """The geometry field, with its encoding and SRID in the metadata."""
        comment = (
            f"The shape as WKB in SRID {SRID}: {' or '.join(self.geometry_types)}."
        )
        return column("geometry", BinaryType(), comment, encoding="WKB", srid=SRID)

    @property
    def source_schema(self) -> StructType:
        """The schema that a release must provide."""
        return StructType([*self.attributes, self.geometry, StructField("bbox", BBOX)])

    @property
    def table_schema(self) -> StructType:
        """The schema of the landed table."""
        return StructType([*self.attributes, self.geometry, *BOX_COLUMNS])


PLACES = LayerSpec(
    name="places",
    theme="places",
    type="place",
    subject="Points of interest: shops, services, venues and other destinations.",
    geometry_types=("Point",),
    attributes=(
        ID,
        column(
            "categories",
            struct_type(primary=TEXT, alternate=TEXTS),
            "The category that fits the place best, and others that fit as well.",
        ),
        column(
            "confidence",
            DOUBLE,
            "How sure it is that the place exists, from 0 to 1. At 0 it has closed for good.",
        ),
        column(
            "websites", TEXTS, "Web addresses. If given: one or more, none repeated."
        ),
        column(
            "emails", TEXTS, "Mail addresses. If given: one or more, none repeated."
        ),
        column(
            "socials",
            TEXTS,
            "Social network profiles. If given: one or more, none repeated.",
        ),
        column(
            "phones", TEXTS, "Telephone numbers. If given: one or more, none repeated."
        ),
        column(
            "brand",
            struct_type(wikidata=TEXT, names=NAME_SET),
            "The chain that the place is an outlet of. A site with two brands is two places.",
        ),
        column(
            "addresses", ArrayType(ADDRESS), "Postal addresses. If given: one or more."
        ),
        NAMES,
        SOURCES,
        column(
            "operating_status",
            TEXT,
            "Whether the place is still in business.",
            vocabulary.OPERATING_STATUSES,
        ),
        column(
            "basic_category",
            TEXT,
            "A coarse, everyday category. Only places with a primary category have one.",
        ),
        column(
            "taxonomy",
            struct_type(primary=TEXT, hierarchy=TEXTS, alternates=TEXTS),
            "The place's node in the category tree, the path down to it, and other fitting nodes.",
        ),
        VERSION,
    ),
)

BUILDINGS = LayerSpec(
    name="buildings",
    theme="buildings",
    type="building",
    subject="Building footprints, with the heights and floor counts needed to raise them in 3D.",
    geometry_types=AREA_TYPES,
    attributes=(
        ID,
        NAMES,
        SOURCES,
        LEVEL,
        column("height", DOUBLE, "Metres between the building's bottom and its top."),
        column(
            "min_height",
            DOUBLE,
            "Metres of clear space between the ground and its bottom.",
        ),
        column(
            "is_underground",
            FLAG,
            "True if nothing of it shows above ground. A negative level does not imply this.",
        ),
        column("num_floors", INT, "Storeys above ground."),
        column("num_floors_underground", INT, "Storeys below ground."),
        column(
            "min_floor",
            INT,
            "The storey a raised building starts at; stands in for min_height.",
        ),
        column(
            "subtype",
            TEXT,
            "What it is used for today, broadly.",
            vocabulary.BUILDING_SUBTYPES,
        ),
        column(
            "class",
            TEXT,
            "What it is used for today, in detail.",
            vocabulary.BUILDING_CLASSES,
        ),
        column(
            "facade_color",
            TEXT,
            "Colour of the walls: # and three or six hexadecimal digits.",
        ),
        column(
            "facade_material",
            TEXT,
            "What the walls are faced with.",
            vocabulary.FACADE_MATERIALS,
        ),
        column(
            "roof_material",
            TEXT,
            "What the roof is covered with.",
            vocabulary.ROOF_MATERIALS,
        ),
        column("roof_shape", TEXT, "The form of the roof.", vocabulary.ROOF_SHAPES),
        column("roof_direction", DOUBLE, "Compass direction of the ridge, in degrees."),
        column(
            "roof_orientation",
            TEXT,
            "How the ridge runs compared with the footprint's long side.",
            vocabulary.ROOF_ORIENTATIONS,
        ),
        column(
            "roof_color",
            TEXT,
            "Colour of the roof: # and three or six hexadecimal digits.",
        ),
        column(
            "roof_height", DOUBLE, "Metres between the eaves and the top of the roof."
        ),
        column(
            "has_parts",
            FLAG,
            "True if separate features model sections of the building.",
        ),
        VERSION,
    ),
)

WATER = LayerSpec(
    name="water",
    theme="base",
    type="water",
    subject=(
        'Seas and inland water. Subtype "ocean" is the sea\'s surface, cut into tiles. Subtype '
        '"physical" with class "ocean" or "sea" marks where to put a name. The others are inland.'
    ),
    geometry_types=("Point", "LineString", *AREA_TYPES),
    has_copies=True,
    is_detailed=True,
    attributes=(
        ID,
        NAMES,
        column(
            "subtype", TEXT, "The kind of water, broadly.", vocabulary.WATER_SUBTYPES
        ),
        column(
            "class", TEXT, "The kind of water, in detail.", vocabulary.WATER_CLASSES
        ),
        SOURCES,
        column("source_tags", TAGS, "The upstream record's own tags, untouched."),
        LEVEL,
        column("wikidata", TEXT, "The feature's item in Wikidata."),
        column("is_intermittent", FLAG, "True if it dries up at times."),
        column("is_salt", FLAG, "True for salt water."),
        VERSION,
    ),
)

DIVISION_AREAS = LayerSpec(
    name="division_areas",
    theme="divisions",
    type="division_area",
    subject=(
        "Territories of countries and their subdivisions, on land or including their waters. "
        "Large areas overlap many others, so fewer files can be skipped than in other tables."
    ),
    geometry_types=AREA_TYPES,
    is_detailed=True,
    attributes=(
        ID,
        column(
            "country",
            TEXT,
            "Two-letter code (ISO 3166-1) of the country it is part of.",
        ),
        SOURCES,
        column(
            "subtype",
            TEXT,
            "The kind of division. The values below go from broad to specific.",
            vocabulary.DIVISION_SUBTYPES,
        ),
        column(
            "admin_level",
            INT,
            "Depth in the country's administration: 0 for the country, 1 for a region, more "
            "below. Always given for counties and anything broader.",
        ),
        column(
            "class",
            TEXT,
            "Whether the area stops at the coast or takes in territorial waters.",
            vocabulary.DIVISION_CLASSES,
        ),
        NAMES,
        column(
            "is_land",
            FLAG,
            "True for the outline cut at the coast, which is the one to draw.",
        ),
        column(
            "is_territorial",
            FLAG,
            "True for the full extent, which is the one to geocode with.",
        ),
        column("region", TEXT, "Code (ISO 3166-2) of the region it is part of."),
        column("division_id", TEXT, "Shared by all areas of one division."),
        VERSION,
        column("theme", TEXT, "Always 'divisions'."),
        column("type", TEXT, "Always 'division_area'."),
    ),
)

LAYERS = (PLACES, BUILDINGS, WATER, DIVISION_AREAS)

# The layers that can contain lines or polygons.
SHAPE_LAYERS = (BUILDINGS, WATER, DIVISION_AREAS)
