SELECT
    (SELECT count(*) FROM alumnos) AS source_csv_rows,
    (SELECT count(*) FROM calificaciones) AS source_json_rows,
    (SELECT count(*) FROM matriculas) AS source_xml_rows,
    (SELECT count(*) FROM clean_students) AS clean_rows_alumnos,
    (SELECT count(*) FROM clean_grades) AS clean_rows_califs,
    (SELECT count(*) FROM clean_enrollments) AS clean_rows_matriculas,
    (SELECT count(*) FROM final_dataset) AS final_rows,
    (SELECT count(*) FROM tidy_grades WHERE typed <> '' AND parsed_score IS NULL)
        + (SELECT count(*) FROM roster_rows SEMI JOIN clean_students USING (fila) WHERE bad_date)
        AS errors_count,
    (SELECT count(*) FROM alumnos ANTI JOIN clean_students USING (fila))
        + (SELECT count(DISTINCT lote) FROM decided_grades WHERE rescaled) AS warns_count,
    (SELECT count(*) FROM tidy_grades WHERE parsed_score NOT BETWEEN 0 AND 5) AS notes_out_of_range,
    (SELECT count(*) FROM clean_students) AS mongo_docs_prepared
