with cut as (
    select definition_id, file_path, generate_subscripts(lines, 1) as line_no, regexp_extract(
        unnest(lines),
        '^\t*((?:ref )?\w+:?)\s+(?:''((?:[^'']|'''')*)''|([^\s=.]+))(?:\.(?:''((?:[^'']|'''')*)''|([^\s=.]+)))?',
        ['opener', 'quoted', 'bare', 'quoted_member', 'bare_member']) as said
    from (select *, string_split(body, chr(10)) as lines from definition_files)
), named as (
    select definition_id, file_path, line_no, said.opener as opener,
        replace(said.quoted, '''''', '''') || said.bare as object,
        replace(said.quoted_member, '''''', '''') || said.bare_member as member,
        case when opener in ('table', 'ref table', 'backingTable:') then 'table'
            when opener in ('column', 'valueColumn:', 'fromColumn:', 'toColumn:') then 'column'
            when opener in ('entity', 'ref entity', 'fromEntity:', 'toEntity:') then 'entity'
            when opener in ('property', 'keyProperty:') then 'property'
            when opener in ('relationship', 'relationship:') then 'relationship'
            when opener in ('expression', 'expressionSource:') then 'expression'
            when opener in ('namespace', 'ref namespace') then 'namespace' end as kind
    from cut
), mentions as (
    select definition_id, file_path, line_no, kind,
        case when member != '' then object
            when kind in ('column', 'property') then arg_max(object, line_no)
                filter (where opener in ('table', 'entity'))
                over (partition by definition_id, file_path order by line_no)
            else '' end as owner,
        if(member != '', member, object) as name, opener = kind as declares
    from named
    where kind is not null
)
select * exclude (declares)
from (select * from mentions where not declares)
anti join (select * from mentions where declares) using (definition_id, kind, owner, name)
