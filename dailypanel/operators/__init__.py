"""Generic ``DataFrame -> DataFrame`` operators over (entity, date, measures) panels."""
