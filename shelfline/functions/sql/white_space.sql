-- The Unicode white space characters.
list_aggregate(
    [chr(code::INTEGER) FOR code IN range(9, 14) || range(8192, 8203)
        || [32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288]],
    'string_agg', ''
)
