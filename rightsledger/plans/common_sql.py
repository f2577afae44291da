"""Common table expressions shared by the job and report SQL queries."""

from rightsledger import schema


def format_columns(columns, template: str = "{}", separator: str = ", ") -> str:
    """Substitute each column name into ``template`` and join the results."""
    return separator.join(template.replace("{}", name) for name in columns)


EXPORT_COLUMNS = format_columns(schema.EXPORT_COLUMNS)
TRACKED_COLUMNS = format_columns(schema.TRACKED)


def tracked_columns_equal(left: str, right: str) -> str:
    return format_columns(
        schema.TRACKED, f"{left}.{{}} IS NOT DISTINCT FROM {right}.{{}}", " AND "
    )


def bucket(faculty_col: str = "faculty") -> str:
    return f"coalesce(nullif({faculty_col}, ''), 'no_faculty_found')"


def parse_file_name_date(file_name_col: str = "file_name") -> str:
    return rf"""CASE WHEN regexp_full_match({file_name_col}, 'export_\d\d_\d\d_\d{{4}}\.xlsx')
        THEN try_strptime({file_name_col}, 'export_%d_%m_%Y.xlsx')::DATE END"""


# routed: all export rows mapped to a faculty. dated: rows of exports in export_files. items: the
# last row per export and item. newest_rows, newest_items: dated and items for the latest export.
EXPORT_CTES = f"""
exports AS (
    SELECT *, created_at::DATE AS retrieved_on,
           row_number() OVER (ORDER BY created_at, export_id) AS position
    FROM export_files),
routed AS (
    SELECT *, {bucket()} AS bucket
    FROM (SELECT r.*, if(m.department IS NULL, 'Unmapped', m.faculty) AS faculty
          FROM export_rows r LEFT JOIN department_map m ON r.department = m.department)),
dated AS (
    SELECT routed.*, created_at, retrieved_on, position FROM routed JOIN exports USING (export_id)),
items AS (
    SELECT * FROM dated WHERE material_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY export_id, material_id)),
newest_rows AS (SELECT * FROM dated WHERE position = (SELECT max(position) FROM exports)),
newest_items AS (SELECT * FROM items WHERE position = (SELECT max(position) FROM exports)),
first_items AS (
    SELECT * FROM items QUALIFY position = min(position) OVER (PARTITION BY material_id)),
last_items AS (
    SELECT * FROM items QUALIFY position = max(position) OVER (PARTITION BY material_id))
"""

# saved: rows of sheets in sheet_files. answers: valid completed rows, with classification trimmed.
SHEET_CTES = f"""
saved AS (
    SELECT sheet_rows.*, tree, faculty, created_at, modified_at,
           coalesce(trim(workflow_status, ' ') = 'Done', false) AS done
    FROM sheet_rows JOIN sheet_files USING (sheet_id)),
faculty_rows AS (SELECT * FROM saved WHERE tree = 'faculties'),
answers AS (
    SELECT * REPLACE (trim(manual_classification, ' ') AS manual_classification) FROM saved
    WHERE material_id IS NOT NULL AND done
      AND trim(manual_classification, ' ') IN {schema.REVIEW_CLASSES}),
latest_answers AS (
    SELECT * FROM answers WHERE tree = 'faculties'
    QUALIFY row_number() OVER (
        PARTITION BY material_id ORDER BY modified_at DESC, row_id DESC) = 1),
best_answers AS (
    SELECT *, count(*) OVER (PARTITION BY material_id) AS answers
    FROM answers WHERE tree IN ('faculties', 'all_items')
    QUALIFY row_number() OVER (
        PARTITION BY material_id
        ORDER BY tree = 'faculties' DESC, modified_at DESC, row_id DESC) = 1)
"""

# delta: items in the latest export whose version is not on any faculty sheet.
DELTA_CTES = f"""{EXPORT_CTES}, {SHEET_CTES},
delta AS (
    SELECT *, if(EXISTS (FROM faculty_rows f WHERE f.material_id = i.material_id),
                 'changed', 'new') AS change_type
    FROM newest_items i
    WHERE NOT EXISTS (FROM faculty_rows f WHERE f.material_id = i.material_id
                      AND f.last_change IS NOT DISTINCT FROM i.last_change))
"""

NORMALIZED_STATUS_EXPR = """
CASE trim(workflow_status, ' ') WHEN 'To Do' THEN 'ToDo' WHEN 'not checked' THEN 'ToDo'
     WHEN 'In Progress' THEN 'InProgress' ELSE nullif(trim(workflow_status, ' '), '') END
"""
