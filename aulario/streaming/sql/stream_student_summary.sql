SELECT s.*, clasificacion_rendimiento FROM grade_summary s JOIN classify_bands USING (id_alumno)
