WITH texts AS (
    SELECT v.material_id, lower(v.attribute) AS attribute,
           CASE WHEN v.attribute = 'UNIT_SZ_AS' THEN v.value_id ELSE l.description END AS text
    FROM attribute_values v
    LEFT JOIN attribute_labels l ON l.attribute = v.attribute AND l.value_id = v.value_id AND v.attribute <> 'UNIT_SZ_AS'
    WHERE v.attribute = upper(v.attribute)
), wide AS (
    PIVOT texts ON attribute IN (
        'sector', 'sub_sector', 'category', 'segment', 'brand', 'form_globl', 'form_det',
        'sub_brand', 'fl_sc_det', 'unit_sz_as', 'cb1', 'prim_pk_tp', 'tdc_val', 'cb2', 'cb3', 'cb4',
        'cb5', 'cb6', 'cb7', 'csu_ind', 'cust_purp', 'cust_type', 'evday_avai', 'pto_prod', 'gp1',
        'gp2', 'gp3', 'gp4', 'gp5', 'count', 'art_brand', 'ref_nref', 'collection', 'prod_size',
        'gender', 'shade_code', 'cons_pk_sz', 'outlet', 'label', 'clr_shd_nm', 'cos_col',
        'frq_of_use', 'usage'
    ) USING string_agg(text, '' ORDER BY text) GROUP BY material_id
)
SELECT material_id, coalesce(COLUMNS(* EXCLUDE material_id), '')
FROM wide WHERE material_id IN (SELECT material_id FROM texts WHERE attribute IN (
        'sector', 'sub_sector', 'category', 'segment', 'brand', 'form_globl', 'form_det',
        'sub_brand', 'fl_sc_det', 'unit_sz_as', 'cb1', 'prim_pk_tp', 'tdc_val', 'cb2', 'cb3', 'cb4',
        'cb5', 'cb6', 'cb7', 'csu_ind', 'cust_purp', 'cust_type', 'evday_avai', 'pto_prod', 'gp1',
        'gp2', 'gp3', 'gp4', 'gp5', 'count', 'art_brand', 'ref_nref', 'collection', 'prod_size',
        'gender', 'shade_code', 'cons_pk_sz', 'outlet', 'label', 'clr_shd_nm', 'cos_col',
        'frq_of_use', 'usage'
))
