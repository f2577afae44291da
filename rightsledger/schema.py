"""Schemas, column sets and allowed values for the review process."""

from collections.abc import Mapping

KEY = "material_id"

# Export columns after header normalisation, in file order.
EXPORT_TYPES = {
    "material_id": "bigint",
    "period": "string",
    "department": "string",
    "course_code": "string",
    "course_name": "string",
    "url": "string",
    "document_name": "string",
    "title": "string",
    "owner": "string",
    "file_type": "string",
    "classification": "string",
    "material_kind": "string",
    "ml_prediction": "string",
    "manual_classification": "string",
    "licence_ref": "string",
    "scope": "string",
    "remarks": "string",
    "auditor": "string",
    "last_change": "date",
    "status": "string",
    "uploaded_on": "date",
    "isbn": "string",
    "doi": "string",
    "in_collection": "boolean",
    "count_pages": "bigint",
    "count_words": "bigint",
    "count_pictures": "bigint",
    "author": "string",
    "publisher": "string",
    "ml_confidence": "bigint",
    "pages_x_students": "bigint",
    "count_students": "bigint",
}
EXPORT_COLUMNS = tuple(EXPORT_TYPES)
DESCRIPTIVE_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name != KEY)

# An item is an export row plus the columns added by the pipeline.
ADDED_TYPES = {"retrieved_on": "date", "workflow_status": "string", "faculty": "string"}
ITEM_TYPES = EXPORT_TYPES | ADDED_TYPES
ITEM_COLUMNS = tuple(ITEM_TYPES)
LIVING_TYPES = ITEM_TYPES | {"workflow_remarks": "string", "added_to_sheet_on": "date"}

# A change in any of these columns creates a new item state.
TRACKED = (
    "classification",
    "ml_prediction",
    "manual_classification",
    "last_change",
    "status",
)

# Data entry sheet columns in sheet order, and the subset that faculty staff may edit.
ENTRY_COLUMNS = (
    "url",
    "workflow_status",
    "manual_classification",
    "scope",
    "remarks",
    "ml_prediction",
    "material_id",
    "title",
    "owner",
    "author",
    "department",
    "course_name",
)
ENTRY_TYPES = {name: ITEM_TYPES[name] for name in ENTRY_COLUMNS}
EDITABLE_COLUMNS = ("workflow_status", "manual_classification", "scope", "remarks")

# The two sheets of a review workbook.
COMPLETE_SHEET = "Complete data"
ENTRY_SHEET = "Data entry"

# Workflow statuses in dropdown order, and their legacy aliases.
TODO = "ToDo"
DONE = "Done"
IN_PROGRESS = "InProgress"
NOT_CHECKED = "not checked"
STATUSES = (TODO, DONE, IN_PROGRESS)
STATUS_ALIASES = {"To Do": TODO, NOT_CHECKED: TODO, "In Progress": IN_PROGRESS}
NO_REMARKS = "-"

# Classifications available to reviewers, in dropdown order.
REVIEW_CLASSES = (
    "open access",
    "eigen materiaal - powerpoint",
    "eigen materiaal - overig",
    "lange overname",
    "eigen materiaal - titelindicatie",
)
LONG_EXCERPT = "lange overname"
DELETED = "Deleted"

# Fallback buckets for departments that are missing from the mapping or have no faculty.
UNMAPPED = "Unmapped"
NO_FACULTY = "no_faculty_found"

# The central living sheet, and the two directory trees of dated review sheets.
CENTRAL_SHEET = "all"
FACULTY_TREE = "faculties"
ALL_ITEMS_TREE = "all_items"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert column types to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


EXPORT_ROWS_SCHEMA = to_ddl({"row_id": "bigint", "export_id": "bigint"} | EXPORT_TYPES)
SHEET_ROWS_SCHEMA = to_ddl(
    {"row_id": "bigint", "sheet_id": "bigint"}
    | ENTRY_TYPES
    | {"last_change": "date", "status": "string"}
)
RAW_FILES_SCHEMA = (
    "file_id bigint, file_path string, created_at timestamp_ntz, modified_at timestamp_ntz, "
    "content binary"
)
