"""GTFS-Realtime message classes built at runtime from the public field layout.

No generated bindings and no ``protoc`` are needed: the layout below is turned
into a ``FileDescriptorProto`` and loaded into a private descriptor pool.  The
field names, numbers and enum values are those of the public GTFS-Realtime
specification (``gtfs-realtime.proto``, package ``transit_realtime``).  Every
field is declared ``optional`` so that parsing never rejects a message for a
missing required field: feeds without a header still decode, as do empty bytes.

Callers holding the official descriptor can pass a serialized
``FileDescriptorSet`` instead (see :func:`feed_message_class`).
"""

from __future__ import annotations

import functools

# Enum values of the GTFS-Realtime specification: (enum name, [(value name, number), ...]).
ENUMS = {
    "FeedHeader.Incrementality": [("FULL_DATASET", 0), ("DIFFERENTIAL", 1)],
    "TripUpdate.StopTimeUpdate.ScheduleRelationship": [
        ("SCHEDULED", 0), ("SKIPPED", 1), ("NO_DATA", 2), ("UNSCHEDULED", 3)],
    "TripUpdate.StopTimeUpdate.StopTimeProperties.DropOffPickupType": [
        ("REGULAR", 0), ("NONE", 1), ("PHONE_AGENCY", 2), ("COORDINATE_WITH_DRIVER", 3)],
    "VehiclePosition.VehicleStopStatus": [("INCOMING_AT", 0), ("STOPPED_AT", 1), ("IN_TRANSIT_TO", 2)],
    "VehiclePosition.CongestionLevel": [
        ("UNKNOWN_CONGESTION_LEVEL", 0), ("RUNNING_SMOOTHLY", 1), ("STOP_AND_GO", 2),
        ("CONGESTION", 3), ("SEVERE_CONGESTION", 4)],
    "VehiclePosition.OccupancyStatus": [
        ("EMPTY", 0), ("MANY_SEATS_AVAILABLE", 1), ("FEW_SEATS_AVAILABLE", 2),
        ("STANDING_ROOM_ONLY", 3), ("CRUSHED_STANDING_ROOM_ONLY", 4), ("FULL", 5),
        ("NOT_ACCEPTING_PASSENGERS", 6), ("NO_DATA_AVAILABLE", 7), ("NOT_BOARDABLE", 8)],
    "Alert.Cause": [
        ("UNKNOWN_CAUSE", 1), ("OTHER_CAUSE", 2), ("TECHNICAL_PROBLEM", 3), ("STRIKE", 4),
        ("DEMONSTRATION", 5), ("ACCIDENT", 6), ("HOLIDAY", 7), ("WEATHER", 8), ("MAINTENANCE", 9),
        ("CONSTRUCTION", 10), ("POLICE_ACTIVITY", 11), ("MEDICAL_EMERGENCY", 12)],
    "Alert.Effect": [
        ("NO_SERVICE", 1), ("REDUCED_SERVICE", 2), ("SIGNIFICANT_DELAYS", 3), ("DETOUR", 4),
        ("ADDITIONAL_SERVICE", 5), ("MODIFIED_SERVICE", 6), ("OTHER_EFFECT", 7), ("UNKNOWN_EFFECT", 8),
        ("STOP_MOVED", 9), ("NO_EFFECT", 10), ("ACCESSIBILITY_ISSUE", 11)],
    "Stop.WheelchairBoarding": [("UNKNOWN", 0), ("AVAILABLE", 1), ("NOT_AVAILABLE", 2)],
    "Alert.SeverityLevel": [("UNKNOWN_SEVERITY", 1), ("INFO", 2), ("WARNING", 3), ("SEVERE", 4)],
    "TripDescriptor.ScheduleRelationship": [
        ("SCHEDULED", 0), ("ADDED", 1), ("UNSCHEDULED", 2), ("CANCELED", 3), ("REPLACEMENT", 5),
        ("DUPLICATED", 6), ("DELETED", 7), ("NEW", 8)],
    "VehicleDescriptor.WheelchairAccessible": [
        ("NO_VALUE", 0), ("UNKNOWN", 1), ("WHEELCHAIR_ACCESSIBLE", 2), ("WHEELCHAIR_INACCESSIBLE", 3)],
}

# Message fields of the GTFS-Realtime specification: message -> [(field, number, type, repeated)].
# A type that is not a scalar names a message or an enum above.
MESSAGES = {
    "FeedMessage": [("header", 1, "FeedHeader", False), ("entity", 2, "FeedEntity", True)],
    "FeedHeader": [
        ("gtfs_realtime_version", 1, "string", False),
        ("incrementality", 2, "FeedHeader.Incrementality", False),
        ("timestamp", 3, "uint64", False),
        ("feed_version", 4, "string", False)],
    "FeedEntity": [
        ("id", 1, "string", False), ("is_deleted", 2, "bool", False),
        ("trip_update", 3, "TripUpdate", False), ("vehicle", 4, "VehiclePosition", False),
        ("alert", 5, "Alert", False), ("shape", 6, "Shape", False), ("stop", 7, "Stop", False),
        ("trip_modifications", 8, "TripModifications", False)],
    "TripUpdate": [
        ("trip", 1, "TripDescriptor", False),
        ("stop_time_update", 2, "TripUpdate.StopTimeUpdate", True),
        ("vehicle", 3, "VehicleDescriptor", False),
        ("timestamp", 4, "uint64", False), ("delay", 5, "int32", False),
        ("trip_properties", 6, "TripUpdate.TripProperties", False)],
    "TripUpdate.StopTimeEvent": [
        ("delay", 1, "int32", False), ("time", 2, "int64", False),
        ("uncertainty", 3, "int32", False), ("scheduled_time", 4, "int64", False)],
    "TripUpdate.StopTimeUpdate": [
        ("stop_sequence", 1, "uint32", False),
        ("arrival", 2, "TripUpdate.StopTimeEvent", False),
        ("departure", 3, "TripUpdate.StopTimeEvent", False),
        ("stop_id", 4, "string", False),
        ("schedule_relationship", 5, "TripUpdate.StopTimeUpdate.ScheduleRelationship", False),
        ("stop_time_properties", 6, "TripUpdate.StopTimeUpdate.StopTimeProperties", False),
        ("departure_occupancy_status", 7, "VehiclePosition.OccupancyStatus", False)],
    "TripUpdate.StopTimeUpdate.StopTimeProperties": [
        ("assigned_stop_id", 1, "string", False), ("stop_headsign", 2, "string", False),
        ("pickup_type", 3, "TripUpdate.StopTimeUpdate.StopTimeProperties.DropOffPickupType", False),
        ("drop_off_type", 4, "TripUpdate.StopTimeUpdate.StopTimeProperties.DropOffPickupType", False)],
    "TripUpdate.TripProperties": [
        ("trip_id", 1, "string", False), ("start_date", 2, "string", False),
        ("start_time", 3, "string", False), ("shape_id", 4, "string", False),
        ("trip_headsign", 5, "string", False), ("trip_short_name", 6, "string", False)],
    "VehiclePosition": [
        ("trip", 1, "TripDescriptor", False), ("position", 2, "Position", False),
        ("current_stop_sequence", 3, "uint32", False),
        ("current_status", 4, "VehiclePosition.VehicleStopStatus", False),
        ("timestamp", 5, "uint64", False),
        ("congestion_level", 6, "VehiclePosition.CongestionLevel", False),
        ("stop_id", 7, "string", False), ("vehicle", 8, "VehicleDescriptor", False),
        ("occupancy_status", 9, "VehiclePosition.OccupancyStatus", False),
        ("occupancy_percentage", 10, "uint32", False),
        ("multi_carriage_details", 11, "VehiclePosition.CarriageDetails", True)],
    "VehiclePosition.CarriageDetails": [
        ("id", 1, "string", False), ("label", 2, "string", False),
        ("occupancy_status", 3, "VehiclePosition.OccupancyStatus", False),
        ("occupancy_percentage", 4, "int32", False), ("carriage_sequence", 5, "uint32", False)],
    "Alert": [
        ("active_period", 1, "TimeRange", True), ("informed_entity", 5, "EntitySelector", True),
        ("cause", 6, "Alert.Cause", False), ("effect", 7, "Alert.Effect", False),
        ("url", 8, "TranslatedString", False), ("header_text", 10, "TranslatedString", False),
        ("description_text", 11, "TranslatedString", False),
        ("tts_header_text", 12, "TranslatedString", False),
        ("tts_description_text", 13, "TranslatedString", False),
        ("severity_level", 14, "Alert.SeverityLevel", False),
        ("image", 15, "TranslatedImage", False), ("image_alternative_text", 16, "TranslatedString", False),
        ("cause_detail", 17, "TranslatedString", False), ("effect_detail", 18, "TranslatedString", False)],
    "TimeRange": [("start", 1, "uint64", False), ("end", 2, "uint64", False)],
    "Position": [
        ("latitude", 1, "float", False), ("longitude", 2, "float", False),
        ("bearing", 3, "float", False), ("odometer", 4, "double", False), ("speed", 5, "float", False)],
    "TripDescriptor": [
        ("trip_id", 1, "string", False), ("start_time", 2, "string", False),
        ("start_date", 3, "string", False),
        ("schedule_relationship", 4, "TripDescriptor.ScheduleRelationship", False),
        ("route_id", 5, "string", False), ("direction_id", 6, "uint32", False),
        ("modified_trip", 7, "TripDescriptor.ModifiedTripSelector", False)],
    "TripDescriptor.ModifiedTripSelector": [
        ("modifications_id", 1, "string", False), ("affected_trip_id", 2, "string", False),
        ("start_time", 3, "string", False), ("start_date", 4, "string", False)],
    "VehicleDescriptor": [
        ("id", 1, "string", False), ("label", 2, "string", False),
        ("license_plate", 3, "string", False),
        ("wheelchair_accessible", 4, "VehicleDescriptor.WheelchairAccessible", False)],
    "EntitySelector": [
        ("agency_id", 1, "string", False), ("route_id", 2, "string", False),
        ("route_type", 3, "int32", False), ("trip", 4, "TripDescriptor", False),
        ("stop_id", 5, "string", False), ("direction_id", 6, "uint32", False)],
    "TranslatedString": [("translation", 1, "TranslatedString.Translation", True)],
    "TranslatedString.Translation": [("text", 1, "string", False), ("language", 2, "string", False)],
    "TranslatedImage": [("localized_image", 1, "TranslatedImage.LocalizedImage", True)],
    "TranslatedImage.LocalizedImage": [
        ("url", 1, "string", False), ("media_type", 2, "string", False), ("language", 3, "string", False)],
    "Shape": [("shape_id", 1, "string", False), ("encoded_polyline", 2, "string", False)],
    "Stop": [
        ("stop_id", 1, "string", False), ("stop_code", 2, "TranslatedString", False),
        ("stop_name", 3, "TranslatedString", False), ("tts_stop_name", 4, "TranslatedString", False),
        ("stop_desc", 5, "TranslatedString", False), ("stop_lat", 6, "float", False),
        ("stop_lon", 7, "float", False), ("zone_id", 8, "string", False),
        ("stop_url", 9, "TranslatedString", False), ("parent_station", 11, "string", False),
        ("stop_timezone", 12, "string", False), ("wheelchair_boarding", 13, "Stop.WheelchairBoarding", False),
        ("level_id", 14, "string", False), ("platform_code", 15, "TranslatedString", False)],
    "TripModifications": [
        ("selected_trips", 1, "TripModifications.SelectedTrips", True), ("start_times", 2, "string", True),
        ("service_dates", 3, "string", True), ("modifications", 4, "TripModifications.Modification", True)],
    "TripModifications.SelectedTrips": [("trip_ids", 1, "string", True), ("shape_id", 2, "string", False)],
    "TripModifications.Modification": [
        ("start_stop_selector", 1, "StopSelector", False), ("end_stop_selector", 2, "StopSelector", False),
        ("propagated_modification_delay", 3, "int32", False), ("replacement_stops", 4, "ReplacementStop", True),
        ("service_alert_id", 5, "string", False), ("last_modified_time", 6, "uint64", False)],
    "StopSelector": [("stop_sequence", 1, "uint32", False), ("stop_id", 2, "string", False)],
    "ReplacementStop": [("travel_time_to_stop", 1, "int32", False), ("stop_id", 2, "string", False)],
}

PACKAGE = "transit_realtime"


def file_descriptor_set() -> bytes:
    """The layout above as a serialized ``FileDescriptorSet``."""
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(
        name="headway_gtfs_realtime.proto", package=PACKAGE, syntax="proto2")
    scalar = descriptor_pb2.FieldDescriptorProto
    scalar_types = {
        "string": scalar.TYPE_STRING, "bool": scalar.TYPE_BOOL, "float": scalar.TYPE_FLOAT,
        "double": scalar.TYPE_DOUBLE, "int32": scalar.TYPE_INT32, "int64": scalar.TYPE_INT64,
        "uint32": scalar.TYPE_UINT32, "uint64": scalar.TYPE_UINT64,
    }
    protos: dict[str, object] = {}

    def message_proto(path: str):
        if path in protos:
            return protos[path]
        parent, _, leaf = path.rpartition(".")
        container = message_proto(parent).nested_type if parent else fdp.message_type
        proto = container.add(name=leaf)
        protos[path] = proto
        return proto

    for path in MESSAGES:
        message_proto(path)
    for path, values in ENUMS.items():
        parent, _, leaf = path.rpartition(".")
        enum = message_proto(parent).enum_type.add(name=leaf)
        for name, number in values:
            enum.value.add(name=name, number=number)
    for path, fields in MESSAGES.items():
        proto = message_proto(path)
        for name, number, ftype, repeated in fields:
            field = proto.field.add(
                name=name, number=number,
                label=scalar.LABEL_REPEATED if repeated else scalar.LABEL_OPTIONAL)
            if ftype in scalar_types:
                field.type = scalar_types[ftype]
            else:
                field.type = scalar.TYPE_ENUM if ftype in ENUMS else scalar.TYPE_MESSAGE
                field.type_name = f".{PACKAGE}.{ftype}"
    return descriptor_pb2.FileDescriptorSet(file=[fdp]).SerializeToString()


@functools.lru_cache(maxsize=8)
def feed_message_class(descriptor_set: bytes | None = None, message_name: str = f"{PACKAGE}.FeedMessage"):
    """Message class for ``FeedMessage``, built once per process (executors cache it)."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fds = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set or file_descriptor_set())
    pool = descriptor_pool.DescriptorPool()
    for fdp in fds.file:
        pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(message_name))


def message_to_dict(message) -> dict:
    """The message as the JSON object of the protobuf JSON mapping.

    Same result as ``google.protobuf.json_format.MessageToDict`` with default
    options for these (extension-free) messages — camelCase names, 64-bit
    integers as strings, enums by name, set fields only, float32 in shortest
    form — without its general-purpose machinery, so decoding stays cheap on
    executors.
    """
    return _convert_message(message)


_FIELD_HANDLERS: dict = {}


def _handler(field):
    from google.protobuf.descriptor import FieldDescriptor as FD
    from numpy import float32

    def special(value):
        if value != value:
            return "NaN"
        if value in (float("inf"), float("-inf")):
            return "Infinity" if value > 0 else "-Infinity"
        return None

    def as_float(value):
        s = special(value)
        return s if s is not None else float(str(float32(value)))  # fewest digits that give the same float32

    def as_double(value):
        s = special(value)
        return s if s is not None else value

    def as_enum(value, values=field.enum_type.values_by_number if field.enum_type else None):
        enum_value = values.get(value) if values is not None else None
        return enum_value.name if enum_value is not None else value

    def as_bytes(value):
        import base64

        return base64.b64encode(value).decode("utf-8")

    kinds = {
        FD.TYPE_MESSAGE: _convert_message, FD.TYPE_GROUP: _convert_message,
        FD.TYPE_ENUM: as_enum, FD.TYPE_FLOAT: as_float, FD.TYPE_DOUBLE: as_double,
        FD.TYPE_INT64: str, FD.TYPE_UINT64: str, FD.TYPE_SINT64: str,
        FD.TYPE_FIXED64: str, FD.TYPE_SFIXED64: str, FD.TYPE_BYTES: as_bytes,
    }
    return kinds.get(field.type)


def _convert_message(message) -> dict:
    out = {}
    for field, value in message.ListFields():
        handler = _FIELD_HANDLERS.get(field)
        if handler is None and field not in _FIELD_HANDLERS:
            handler = _FIELD_HANDLERS[field] = _handler(field)
        repeated = field.is_repeated
        if handler is None:
            out[field.json_name] = list(value) if repeated else value
        elif repeated:
            out[field.json_name] = [handler(v) for v in value]
        else:
            out[field.json_name] = handler(value)
    return out
