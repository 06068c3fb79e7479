SELECT '' AS missing_columns, true AS passed
