select *,
    case when base_type in ('string', 'char', 'varchar', 'nchar', 'nvarchar', 'text', 'ntext', 'uniqueidentifier')
            then 'string'
        when base_type in ('integer', 'int', 'long', 'bigint', 'short', 'smallint', 'byte', 'tinyint') then 'int64'
        when base_type in ('double', 'float', 'real', 'decimal', 'numeric', 'number', 'money', 'smallmoney')
            then 'double'
        when base_type in
            ('date', 'timestamp', 'timestamp_ntz', 'datetime', 'datetime2', 'smalldatetime', 'datetimeoffset')
            then 'dateTime'
        when base_type in ('boolean', 'bool', 'bit') then 'boolean' end as logical_type
from (
    select distinct *,
        split_part(lower(trim(coalesce(data_type, 'string'))), '(', 1) as base_type,
        lower(regexp_replace(column_name, '[^A-Za-z0-9]', '', 'g')) as normal_name
    from catalog_columns
    where column_name is not null)
