SELECT * FROM student_report
