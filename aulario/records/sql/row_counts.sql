SELECT 'alumnos' AS name, count(*) AS row_count FROM alumnos
UNION ALL SELECT 'calificaciones', count(*) FROM calificaciones
UNION ALL SELECT 'matriculas', count(*) FROM matriculas
UNION ALL SELECT 'dataset_final', count(*) FROM final_dataset
