"""Fixed schemas of the post messages.

Every message on the bus is one JSON envelope ``{"payload": status}``.  The
schema is declared here and never inferred: keys are matched case-sensitively,
unknown keys are ignored, and a value that does not fit its declared type nulls
only that field.

Field spellings follow the message format as it was first declared, including
the lower-case ``longitude`` and the upper-case ``END`` of hashtag entities.
Those keys never match the data, which spells them ``Longitude`` and ``End``;
no query reads them.  Reply ids are 64-bit and the reply screen name is a
string, so that real replies keep their fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
BOOL = T.BooleanType()
INT = T.IntegerType()
LONG = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLACE = _struct(
    ("Name", STR), ("StreetAddress", STR), ("CountryCode", STR), ("Id", STR),
    ("Country", STR), ("PlaceType", STR), ("URL", STR), ("FullName", STR),
)

GEO_LOCATION = _struct(("Latitude", T.FloatType()), ("longitude", T.FloatType()))

USER = _struct(
    ("Id", STR), ("Name", STR), ("ScreenName", STR), ("Location", STR), ("Description", STR),
    ("ContributorsEnabled", BOOL), ("OriginalProfileImageURL", STR), ("DefaultProfileImage", BOOL),
    ("URL", STR), ("Protected", BOOL), ("DefaultProfile", BOOL), ("FollowersCount", INT),
    ("FriendsCount", INT), ("CreatedAt", LONG), ("FavoriteCount", INT), ("UtcOffset", INT),
    ("TimeZone", STR), ("StatusesCount", INT), ("GeoEnabled", BOOL), ("Verified", BOOL), ("Lang", STR),
)

MENTION = _struct(("Name", STR), ("Id", STR), ("Text", STR), ("ScreenName", STR))

HASHTAG = _struct(("Text", STR), ("Start", STR), ("END", STR))

STATUS = _struct(
    ("CreatedAt", LONG), ("Id", STR), ("Text", STR), ("Source", STR), ("Truncated", BOOL),
    ("InReplyToStatusId", LONG), ("InReplyToUserId", LONG), ("InReplyToScreenName", STR),
    ("GeoLocation", GEO_LOCATION), ("Place", PLACE), ("Favorited", BOOL), ("Retweeted", BOOL),
    ("FavoriteCount", INT), ("User", USER), ("Retweet", BOOL), ("Contributors", T.ArrayType(LONG)),
    ("UserMentionEntities", T.ArrayType(MENTION)), ("HashtagEntities", T.ArrayType(HASHTAG)),
    ("RetweetCount", INT), ("RetweetedByMe", BOOL), ("CurrentUserRetweetId", LONG),
    ("PossiblySensitive", BOOL), ("Lang", STR), ("WithheldInCountries", T.ArrayType(STR)),
)

ENVELOPE = _struct(("payload", STATUS))

# The audit schema used to judge whether a message's fields fit their types.
# It differs from STATUS only where the message format spells a key differently
# from the declared name, so that those present values are type-checked too.
AUDIT_STATUS = T.StructType([
    T.StructField("GeoLocation", _struct(("Latitude", T.DoubleType()), ("Longitude", T.DoubleType())))
    if f.name == "GeoLocation" else
    T.StructField("HashtagEntities", T.ArrayType(_struct(("Text", STR), ("Start", STR), ("End", STR))))
    if f.name == "HashtagEntities" else f
    for f in STATUS.fields
])

# The sixteen flat columns of a parsed post, as (output name, path in the status).
FLAT_POST_COLUMNS: list[tuple[str, str]] = [
    ("Id", "Id"),
    ("CreatedAt", "CreatedAt"),
    ("Text", "Text"),
    ("Source", "Source"),
    ("FavoriteCount", "FavoriteCount"),
    ("Retweet", "Retweet"),
    ("RetweetCount", "RetweetCount"),
    ("UserId", "User.Id"),
    ("FollowersCount", "User.FollowersCount"),
    ("FriendsCount", "User.FriendsCount"),
    ("StatusesCount", "User.StatusesCount"),
    ("verified", "User.Verified"),
    ("HashtagEntities", "HashtagEntities"),
    ("UserMentionEntities", "UserMentionEntities"),
    ("Lang", "Lang"),
    ("Location", "User.Location"),
]

FLAT_POST_NAMES = [name for name, _ in FLAT_POST_COLUMNS]


def prune_status(paths: list[str], status: T.StructType = STATUS) -> T.StructType:
    """Return the status schema cut down to the given dotted paths.

    A path may name a field of the structs inside an array, such as
    ``HashtagEntities.Text``.
    JSON parsing dominates the cost of every query over raw messages, and the
    parser only materialises fields named in its schema, so each query parses
    just the fields it reads.  Cutting fields never changes the values of the
    fields kept.
    """
    wanted: dict[str, list[str]] = {}
    for p in paths:
        head, _, rest = p.partition(".")
        wanted.setdefault(head, [])
        if rest:
            wanted[head].append(rest)
    out = []
    for f in status.fields:
        if f.name not in wanted:
            continue
        sub = wanted[f.name]
        dt = f.dataType
        if sub and isinstance(dt, T.StructType):
            out.append(T.StructField(f.name, prune_status(sub, dt), True))
        elif sub and isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
            out.append(T.StructField(f.name, T.ArrayType(prune_status(sub, dt.elementType), True), True))
        else:
            out.append(f)
    return T.StructType(out)
